"""The insurance warehouse built from the generic operators.

Layers: bronze (raw rows with lineage), silver (cleansed, rule-checked,
historised), governed copies (masks, row filter) and gold (analytic views and
report queries). :class:`strata.plans.warehouse.Warehouse` wires them over one
folder of delivered feed tables.
"""
