"""DataFrame operators: cleaning, panel joins, aggregates, rankings, features and regression."""
