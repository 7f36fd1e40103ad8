"""The jobs, one module per business area."""
