"""Input tables, and the datasets, snapshots and reports that jobs write.

Writers only add files and never overwrite or delete stored data. Readers see only committed writes. Every table
assumes a single writer at a time.
"""
