"""Entry point for `python -m onblock` and for spark-submit."""

from onblock.cli import main

if __name__ == "__main__":
    main()
