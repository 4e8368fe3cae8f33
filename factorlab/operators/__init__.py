"""DataFrame operators: cleaning, splits, metrics, ROC, profiles, factorization, sweeps, top-k, merge."""
