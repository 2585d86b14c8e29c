"""Structured Streaming jobs.

Each job processes the available files in its source table, stops, and returns its output read back from the sink.
Rerunning with the same ``data_dir`` resumes from the checkpoint, including after a crash. ``files_per_batch`` limits
the micro-batch size. With ``poll_seconds``, a stream runs indefinitely and polls for new files at that interval.

Pages and cards can arrive days late and must not be dropped, so no stream uses a watermark. State is therefore
unbounded. It is limited to a few values per key and stored in RocksDB rather than on the heap.
"""
