"""Run a job with ``python -m riskloom``, or pass this file to spark-submit."""

from riskloom.cli import main

raise SystemExit(main())
