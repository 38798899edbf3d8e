"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a warehouse and returns a ``DataStreamWriter`` that checkpoints to that
warehouse. The caller sets the trigger and starts the query.

Corrections can arrive arbitrarily late, so no watermark could safely evict a key. The jobs therefore don't use
Spark's state store: state is kept in the published tables, and executors are stateless between micro-batches.
Each micro-batch appends data proportional to its own size. Run the ``compact`` command on a schedule.
"""
