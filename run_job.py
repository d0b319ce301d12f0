"""Script for ``spark-submit``: runs one job, see ``python -m landfall --help``."""

import sys

from landfall.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
