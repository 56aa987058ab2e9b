-- continues _steps.sql
SELECT damage_text, damage_usd FROM dollars
