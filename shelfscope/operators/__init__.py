"""Report operators: DataFrame -> DataFrame functions keyed by ``request_id``.

Every operator works on a batch of requests, so one report is simply a batch
of one.  ``scope`` narrows the inputs to each request, ``cube`` builds the two
shared aggregates, and ``brand``, ``subcategory`` and ``product`` derive the
report sections from them.
"""
