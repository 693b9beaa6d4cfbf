"""DataFrame-to-DataFrame transformations. None of them reads or writes a warehouse table.

Some trigger Spark jobs eagerly because they need a size or value range to build the rest of the query plan.
"""
