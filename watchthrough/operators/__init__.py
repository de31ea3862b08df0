"""DataFrame transformations: the rollup, its stages, audits and analyses."""
