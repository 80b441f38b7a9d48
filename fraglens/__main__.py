"""CLI entry point. Run it with `python -m fraglens` or pass it to spark-submit as the application file."""

from fraglens.cli import main

if __name__ == "__main__":
    main()
