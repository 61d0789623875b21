"""Table suites, data-set runs and the per-folder jobs built on the operators."""
