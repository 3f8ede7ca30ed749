"""Spark ML models trained on trip data.

``fare``, ``duration``, ``distance`` and ``tips`` share an interface: ``records(trips)`` selects the records the
model applies to, ``train(records)`` returns a ``PipelineModel`` that can be saved, and ``score(model, records)``
generates predictions.
"""
