SELECT *
FROM word_lists
WHERE list_name IN ('urgency', 'credential', 'bank_alert', 'payment_request', 'invoice',
                    'greeting', 'threat', 'delivery')
