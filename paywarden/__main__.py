"""Run the CLI via `python -m paywarden` or `spark-submit`."""

import sys

from paywarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
