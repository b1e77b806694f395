"""Entry point for `python -m panelytics` and for `spark-submit`."""

from panelytics.cli import main

if __name__ == "__main__":
    main()
