"""DataFrame -> DataFrame operators.

They read no input tables themselves; the few that cut lineage before a size check
(``joins.join_small_side``) checkpoint to the session's checkpoint directory.
"""
