"""Scalar functions composed of Spark built-ins, so rows are processed entirely in the JVM.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or
``F.expr``::

    venues.selectExpr("row_id", f"{text.clean('name')} AS name").where(urls.is_http("url"))

Spark parses an expression string in one call, whereas a ``Column`` tree needs about a dozen Py4J calls
per node. For large expressions that adds seconds per plan, and streaming jobs replan every micro-batch.
"""
