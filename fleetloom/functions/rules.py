"""Business rule constants for the mart's classifications. Spelling and case must match the feed."""

# Dummy vehicles: the placeholder's exact name, and substrings matched against lowercased names.
PLACEHOLDER_NAME = "Z123456"
DUMMY_NAME_WORDS = ("test", "shell")

# All known vehicle statuses, by operational fleet group.
FLEET_GROUPS = {
    "Incoming Fleet": ("S1. In Transit",),
    "Boxed Bikes": (
        "S0. Staging",
        "S2. On Inventory",
        "S3. Assembled",
        "S4. Quality Assured",
    ),
    "Available Fleet": (
        "S9. Fleet Available",
        "S13. Reserved",
        "S15. Sales (New)",
        "S17. For Delivery",
        "S32. Fleet Available - B2B",
    ),
    "Active Fleet": ("S10. Active", "S12. Internal Use", "S30. Works Well - B2B"),
    "In Maintenance": (
        "S5. Assembly Maintenance",
        "S6. Freight Issue",
        "S8. In Transfer",
        "S11. Maintenance",
        "S22. Maintenance Customer",
        "S23. External Maintenance",
        "S24. Awaiting Pickup",
        "S24. Awaiting Pick-up",
        "S31. Needs Maintenance - B2B",
        "S33. Long Term Maintenance",
        "S39. Asset Quarantine",
    ),
    "In Recovery": ("S14. In Recovery",),
    "Sales Allocation": ("S16. Sales (Used)",),
    "Sold Vehicles": ("S18. Asset Sold",),
    "Pending Write Off": ("S34. Awaiting Decommission", "S40. Overdue Investigation"),
    "Write Off Vehicles": (
        "S7. DOA",
        "S19. RMA",
        "S19. Warranty Inquiry",
        "S20. Part Redistribution",
        "S21. Decommissioned",
    ),
}

# Fleet groups that finance counts as stock, plus one status from another group.
STOCK_GROUPS = (
    "Incoming Fleet",
    "Boxed Bikes",
    "Available Fleet",
    "In Maintenance",
    "Sales Allocation",
)
OTHER_STOCK_STATUSES = ("S34. Awaiting Decommission",)

# The site that each country uses for vehicles under investigation.
INVESTIGATION_SITE = "Investigation Group"

# Statuses that count as up and as down in true uptime. Only this spelling of S24 counts.
UP_STATUSES = (
    "S8. In Transfer",
    "S9. Fleet Available",
    "S10. Active",
    "S12. Internal Use",
    "S13. Reserved",
    "S15. Sales (New)",
    "S16. Sales (Used)",
    "S17. For Delivery",
    "S24. Awaiting Pick-up",
    "S30. Works Well - B2B",
    "S32. Fleet Available - B2B",
)
DOWN_STATUSES = ("S11. Maintenance", "S14. In Recovery", "S31. Needs Maintenance - B2B")

# Excluded from all uptime metrics: the customer without maintenance, and one vehicle name prefix.
UNSERVICED_CUSTOMER = "BrindlevoNoMaintenance"
UNSERVICED_CONTACT = "[B2B] | UK | BrindlevoNoMaintenance"
UNSERVICED_NAME_PREFIX = "ACJ"

# Business contact names have the format "[B2B] | country | company".
BUSINESS_TAG = "[B2B]"
NAME_SEPARATOR = " | "

# Maps each business plan to its product.
PRODUCTS = {
    "B2B|Rent": "Rent",
    "B2B|RTO": "RTO",
    "B2B|Buffer-Paid": "Buffer",
    "B2B|Buy": "Sale",
    "B2B|Buy-Maintenance": "Sale & Maintenance Contract",
    "B2B|Maintenance": "Maintenance Only",
}

# Exact plan names, and the substrings used to classify other plans.
RENTAL_PLANS = ("B2B|Rent", "B2B|RTO", "B2B|Buffer-Paid")
MAINTENANCE_PLANS = ("B2B|Buy-Maintenance", "B2B|Maintenance")
BUFFER_PLANS = ("B2B|Buffer-Paid", "B2B|Buffer-Unpaid")
SALE_PLAN = "B2B|Buy"
UNPAID_BUFFER_PLAN = "B2B|Buffer-Unpaid"
DEFAULT_PLAN = "Default"
RENTED_PLAN_WORDS = ("1-rent", "2-rto", "Buffer")
OWNED_PLAN_WORDS = ("3-buy", "2-own")

# Contacts whose owned vehicles are under a maintenance contract, and those who bought outright.
MAINTENANCE_CONTACTS = (
    "[B2B] | US | Brindlevo",
    "[B2B] | UK | Brindlevo",
    "[B2B] | AU | Tessomar",
    "[B2B] | UK | Quillora",
    "[B2B] | US | Havrenta",
)
OUTRIGHT_BUYERS = ("[B2B] | US | Pommerick", "[B2B] | UK | Nuvelkin")

# An outright sale expires this many months after its assignment was created.
SALE_TERM_MONTHS = 12

# Product families in which a vehicle counts as moved to a business customer.
MOVED_FAMILIES = (
    "Rental",
    "Maintenance Contracts",
    "Used Outright Sale",
    "New Outright Sale",
)

# Makes by vehicle class. Bikes of any other make are third-party bikes.
MOPED_MAKES = ("Vantrel", "Okkiro", "Sola Brenna")
CARGO_BIKE_MAKES = (
    "Haulvex",
    "Karvold",
    "Mulwright",
    "Tonnick",
    "Brakket",
    "Lastrup Rad",
    "Portavix",
    "Grendolo",
)
OWN_BIKE_MAKES = ("Pedalon", "NIMBO")
