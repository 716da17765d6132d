"""Models trained on schedule data for imputation, clustering and entity resolution."""
