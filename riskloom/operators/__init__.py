"""DataFrame-to-DataFrame operators: credit risk, features, sampling, models, evaluation, profiling."""
