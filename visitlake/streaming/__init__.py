"""Streaming jobs: ingestion as files arrive and outputs kept current per batch.

All of them run on the ingestion stream of ``visitlake.sources.ingest`` (or a
stream over the same folders) and keep their progress in a checkpoint, so a
restart continues where the last committed batch ended.
"""
