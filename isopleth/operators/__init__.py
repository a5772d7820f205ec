"""Reusable ``DataFrame -> DataFrame`` transformations for chaining with ``DataFrame.transform``.

Keys, ordering columns and lookup tables are always passed as arguments. Missing values must be
null, so apply ``functions.columns.nan_to_null`` first to any DataFrame that was not loaded by this
package's readers.
"""
