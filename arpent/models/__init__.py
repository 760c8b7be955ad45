"""Models fitted from sufficient statistics aggregated in Spark. No model stores individual sales."""
