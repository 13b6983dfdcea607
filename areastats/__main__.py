"""Run a job: ``python -m areastats <job> --help``."""

from areastats.jobs import main

main()
