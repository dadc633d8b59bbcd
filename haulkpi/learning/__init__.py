"""Models trained on the typed tables: risks, wait times, demand and anomalies."""
