"""Entry point for `python -m tidebook` and for `spark-submit`."""

import sys

from tidebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
