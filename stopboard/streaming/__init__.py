"""Tables maintained incrementally from streams of landed files.

Loads can arrive days late and no rows may be dropped, so a watermark could never evict state and Spark's state
store would grow without bound. Stateful jobs therefore keep their state in merge-on-read tables:
each micro-batch is pre-aggregated and appended to a change log, and a view merges the changes at read time.
"""
