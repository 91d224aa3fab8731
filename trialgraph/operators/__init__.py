"""DataFrame -> DataFrame operators.  Key and column names are arguments."""
