"""Models trained on the loan book: default, recovery, credit scores, segments and anomalies."""
