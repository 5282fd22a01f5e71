"""Run the corpus jobs from the command line: `python -m helioframe.llm --help`."""

from helioframe.cli import main
from helioframe.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
