"""Column expressions and NumPy kernels used by the operators."""
