"""Models trained on historical awards: cancellation risk, expected prices and supplier segments."""
