"""Streaming jobs that update tables incrementally as files arrive.

Each call processes all available input and then stops. Calling it again with the same ``output_dir``, after a
clean shutdown or a crash, resumes from the checkpoint there. Late rows are never dropped, so there are no
watermarks; previously seen keys are kept on disk in the RocksDB state store.
"""
