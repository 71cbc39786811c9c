"""Generic DataFrame operators: quality routing, history, temporal joins,
aggregation helpers and test-volume generators. They take column names as
arguments and know nothing about any particular business domain."""
