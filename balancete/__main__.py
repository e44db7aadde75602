"""Entry point for `python -m balancete` and for spark-submit."""

from balancete.cli import main

if __name__ == "__main__":
    main()
