"""DataFrame -> DataFrame operators: trips, bureau reports, imputation, loan features, model."""
