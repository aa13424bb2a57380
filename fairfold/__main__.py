"""CLI entry point for ``python -m fairfold`` and ``spark-submit``."""

from fairfold.cli import main

raise SystemExit(main())
