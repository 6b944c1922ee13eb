"""DataFrame operators: lexicon joins, features, learners, scoring, metrics."""
