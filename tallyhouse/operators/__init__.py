"""DataFrame operators that Spark lacks or that need special handling for skewed keys.

Operators take column names and contain no business logic. They expect timestamps as
``timestamp_ntz`` and prefix their intermediate columns with an underscore.
"""
