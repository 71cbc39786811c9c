"""strata: a Spark-native layered warehouse toolkit.

Raw landing feeds go through bronze (raw rows with lineage), silver (cleansed,
rule-checked, historised), governed copies (masks and row filters) and gold
(analytic views and report queries). Every step is a DataFrame-to-DataFrame
function, so Catalyst plans the whole chain and the same code serves batch and
Structured Streaming.
"""

__version__ = "0.1.0"
