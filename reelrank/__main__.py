"""Entry point for ``python -m reelrank`` and for spark-submit."""

from reelrank.cli import main

raise SystemExit(main())
