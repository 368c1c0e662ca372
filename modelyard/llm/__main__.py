"""Run a corpus job by name: ``python -m modelyard.llm JOB --data FOLDER``."""

from modelyard.cli import main

if __name__ == "__main__":
    main(areas=["llm"])
