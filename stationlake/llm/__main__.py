"""Entry point for `python -m stationlake.llm` and `spark-submit`."""

from stationlake.cli import main, discover_jobs
from stationlake.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
