"""Approximate queries using sketches and samples, trading a known error for much lower cost."""
