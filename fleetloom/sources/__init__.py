"""Readers and writers for source tables, CSV sheets, directory trees and job-managed tables."""
