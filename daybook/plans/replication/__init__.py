"""Table replication between the operational databases, the warehouse and the serving store.

Jobs read from the data directory unless a ``source`` database is given. Full-table copies are
written to the output directory unless a ``target`` database is given.
"""
