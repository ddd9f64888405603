SELECT DISTINCT w.label, w.term, w.weight, h.bias, h.epochs, h.stopped, h.last_val_bce FROM model_weights w JOIN (SELECT DISTINCT label, bias, epochs, stopped, last_val_bce FROM model_heads WHERE version = 'v2') h USING (label) WHERE w.version = 'v2';
