"""Graph algorithms implemented as joins and aggregations over ``src``/``dst`` edge tables.

They iterate to convergence regardless of graph depth. Each iteration is checkpointed, so losing an
executor costs at most one iteration, and high-degree vertices are salted like any other hot key.
"""
