"""Language model and OCR integrations for Spark jobs.

Jobs accept a `Model`: either a plain Python function, called once per row on the executors,
or a `Service`, such as one that replays logged responses.
"""

from balancete.services.base import Service
from balancete.services.live import LiveService, Model, as_service
from balancete.services.recorded import RecordedService, recorded_replies

__all__ = [
    "LiveService",
    "Model",
    "RecordedService",
    "Service",
    "as_service",
    "recorded_replies",
]
