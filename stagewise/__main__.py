"""``python -m stagewise FOLDER NAME...``: run jobs over the tables in a folder and print their rows."""

from __future__ import annotations

import sys

from stagewise.jobs import run_jobs
from stagewise.session import build_session

if __name__ == "__main__":
    if len(sys.argv) < 3:
        sys.exit(__doc__)
    sys.exit(int(any(status == "unknown" for _, status, _ in run_jobs(build_session(), sys.argv[1], sys.argv[2:]))))
