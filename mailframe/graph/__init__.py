"""Graph algorithms for the contact network and reply links.

Iterative algorithms materialize their state in the shared checkpoint directory, so lineage stays short and
losing an executor recomputes only one step. None of them limits graph depth or node degree.
"""
