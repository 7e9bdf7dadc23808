"""The sales fact table and its business rules.

Each rule is a transformation that adds columns to a DataFrame of billing lines, and can also be run on its own
to trace a value. Transformations are ordered to minimize the number of shuffles and the width of shuffled rows:

1. Lookups by order (order details, booked cost and seller), for lines that reference an order.
2. The join with the headers, which are already enriched with customer data.
3. A single lookup by product, which adds the product master data and all product costs.
4. Small catalog lookups and arithmetic, which need no shuffle.
"""
