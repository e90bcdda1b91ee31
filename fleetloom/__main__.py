"""Entry point for ``python -m fleetloom`` and for spark-submit."""

from fleetloom.cli import main

if __name__ == "__main__":
    main()
