"""Jobs that ingest expense documents and maintain the expense register.

If a job accepts a `model` and none is given, the responses logged in `model_replies` are replayed.
"""
