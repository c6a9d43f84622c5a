"""Run a corpus job from the command line: ``python -m tabletrend.llm JOB DATA_DIR [options]``."""

from tabletrend.cli import main
from tabletrend.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
