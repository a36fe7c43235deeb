"""Run the jobs from a shell or a scheduler: ``python -m siltworks --help``."""

from siltworks.cli import main

main()
