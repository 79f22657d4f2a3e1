"""DataFrame -> DataFrame operators: scope, order features, customer features, reports."""
