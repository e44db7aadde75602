"""Structured Streaming jobs.

Each job ingests files from a landing folder, by default its `data_dir`. It processes the available
files and returns the current state of its tables, or keeps running, depending on its
`TriggerConfig`. When restarted with the same `output_dir`, it resumes from its checkpoint.

No job uses a watermark, because late data must never be dropped. State that must be retained
indefinitely is therefore stored in tables rather than in the executors' state store.
"""
