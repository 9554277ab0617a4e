"""DataFrame-to-DataFrame operators.

They build lazy plans; the few that must run Spark work before returning say
so in their docstrings (guards that fail on empty input, the frequent-items
sketch that fixes a candidate list, checkpoints that fix partition contents).
"""
