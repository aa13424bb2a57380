"""Lets ``python -m fairfold.llm`` and ``spark-submit`` run the corpus jobs."""

from fairfold.cli import main
from fairfold.llm.jobs import JOBS

raise SystemExit(main(jobs=JOBS, program="python -m fairfold.llm"))
