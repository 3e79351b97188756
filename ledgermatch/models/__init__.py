"""Models trained on payment history: risk scoring, forecasting, account segmentation and record linkage."""
