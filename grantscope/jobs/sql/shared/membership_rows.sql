SELECT DISTINCT * FROM membership_sets WHERE side IN ('desired', 'recorded')
