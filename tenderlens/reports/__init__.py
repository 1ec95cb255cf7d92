"""Case listings and analyses that let an auditor follow up on an indicator."""
