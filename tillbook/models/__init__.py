"""Models trained on ledger data.

Each model is saved to a folder and loaded from there for inference. Predictive models are evaluated
on later, held-out data, and their ``quality`` table compares the result with a simple baseline.
"""
