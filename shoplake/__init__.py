"""shoplake: a PySpark engine for an online shop's click-stream events.

Messages from the event topic are decoded into a raw bronze layer, validated,
deduplicated and cleaned into silver, aggregated into hourly gold tables and
per-user features, and used to train and apply a purchase model.  Every step is
a function from DataFrame to DataFrame so that Catalyst plans the whole chain.
"""

__all__ = ["session"]
